"""Training-data operators over text, web page and embedding tables.

Each module holds one operator with its general interface and a job of
(spark, data_dir) that applies it to a whole table. Tables lie in ``data_dir`` as
``documents.parquet``, ``pages.parquet``, ``embeddings.parquet`` and so on.
"""
