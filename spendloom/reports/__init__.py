"""The sections of the daily report, for one report day or for the whole history."""
