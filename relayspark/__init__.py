"""relayspark: outbox messages and database change logs on Spark.

The library covers the data work around the transactional-outbox pattern:

* turning table rows into outbox messages with opt-in headers,
* reading header-bearing and legacy message files as one table or stream,
* finding undelivered, duplicated, late or misrouted messages,
* relaying message streams into per-topic folders with checkpointed resume,
* decoding a logical change log and rebuilding a table's current state,
* reading and writing relational tables in parallel over JDBC.

Everything is expressed with DataFrame, SQL and Structured Streaming
built-ins so that Catalyst plans it and the work scales with the cluster.
"""

__version__ = "0.1.0"
