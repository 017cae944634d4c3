"""Detailed spend and audience analytics that supplement the daily report."""
