"""kolam: an order-to-payment data warehouse and review-text toolkit on Apache Spark.

Operational tables (customers, orders, order lines, invoices, payments, products,
a customer change feed and a raw JSON review feed) become a star schema: an
insert-only customer dimension, a type-2 customer history, a calendar, and an
accumulating-snapshot fact that follows every order through invoice and payment.
Reports, data-quality checks, streaming loaders, text cleaning and a few models
are built on the same tables.  Every job is a DataFrame plan that Spark plans,
partitions and runs; nothing passes whole through the driver.
"""

__version__ = "0.1.0"
