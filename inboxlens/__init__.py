"""inboxlens: loading and analysing e-mail campaign activity reports with Spark.

- ``inboxlens.functions``: column expressions (null markers, cell classes, dates, addresses)
- ``inboxlens.operators``: DataFrame operators (discovery, binding, validation, cleaning, visitors, merge)
- ``inboxlens.sources``: input tables, a CSV drop-folder reader, archives and the output warehouse
- ``inboxlens.plans``: the jobs, each ``(spark, root) -> DataFrame``
- ``inboxlens.streaming``: Structured Streaming over a landing folder of deliveries

``python -m inboxlens`` runs a daily load or a schedule of them.
"""
