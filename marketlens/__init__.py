"""marketlens: merchant sales analytics on Apache Spark.

The library turns a raw table of card purchases and a merchant list into
advisory reports for a merchant choosing where, what and when to sell:
top merchants per month and city, category and hour profiles, city
performance, seasonality, opening-hour windows and the profitability of
installment payments.  Every job is a Spark DataFrame plan; nothing is
collected to the driver except small results the caller asks for.
"""

__version__ = "0.1.0"
