"""Aircraft turnaround analytics on Spark.

Clean radar, ADS-B, weather and flight-plan tables, derive how long each aircraft stays on the
ground, reconcile the two sensors, classify flights, prepare a modelling table and train, score
and explain regression models of ground time, all as DataFrame jobs.
"""

__version__ = "0.1.0"
