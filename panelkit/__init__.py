"""panelkit: Spark-native analytics over a daily panel of public-health reports.

The library turns a raw feed of daily reports (cases and deaths per place and
day, with economic, demographic and health indicators), a wide yearly series,
a wide survey and a geography dimension into clean tables, and answers the
usual questions over them: date and month slices, monthly and regional totals,
rankings, side-by-side comparisons, indicator profiles, chart-ready tables and
K-means clustering with an automatic choice of k.

Every operator is a function from DataFrames to a DataFrame. Nothing is
collected to the driver except scalar parameters and small, bounded results
(a top-N list, a silhouette curve).
"""

__version__ = "0.1.0"
