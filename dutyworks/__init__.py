"""dutyworks: import-duty analytics on Apache Spark.

Declarations are priced at the tariff rate in force on their date, duty is
assessed in exact decimals, submissions and payments are processed as batches
or streams, stored data is checked against the schema's rules, and collections
are reported.  Everything is expressed with DataFrame, Spark SQL and
Structured Streaming operations so that it runs unchanged from a laptop to a
large cluster.
"""

__version__ = "0.1.0"
