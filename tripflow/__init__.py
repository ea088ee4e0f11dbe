"""tripflow: a Spark-native ETL and analytics library for vehicle trip data.

Raw trip exports and three small dimensions (states, locations, vehicle types)
are cleaned, enriched and turned into a fact table with duration, geodesic
distance, average speed and theoretical fuel use.  The fact table is kept
current by full and incremental loads and feeds reports and data-quality
profiles.  Every operator is a DataFrame -> DataFrame (or Column -> Column)
function, so plans stay lazy and Catalyst optimises them end to end.
"""

__version__ = "0.1.0"
