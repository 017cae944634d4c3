SELECT DISTINCT * FROM funnel
