"""marketlens: marketplace order analytics on Spark.

Loads the nine exports of an online marketplace (orders, items, payments,
reviews, customers, products, category names, sellers, geolocation), cleans
them, joins an item-grain fact table, and derives revenue, seller and delivery
reports, an ABC inventory classification and K-Means product segments, all as
lazy DataFrame operators that stay distributed.
"""

__version__ = "0.1.0"
