"""lodgestar: a Spark-native warehouse build for short-term rental market data.

It turns raw listing exports and daily availability calendars into a validated
star schema (listing, location and date dimensions around a daily fact table),
reconciles the result against its sources, publishes it, and answers the
market, quality, snapshot, geographic and streaming questions a rental-market
data team asks of those tables.

Every step is a function from DataFrames to a DataFrame built from Spark's
own expressions, so Catalyst can prune, push down and plan the work.
"""

__version__ = "0.1.0"
