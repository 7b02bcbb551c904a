"""Training-data operators: counting, packing, de-duplicating, searching,
scanning, filtering, archiving, segmenting and sharding text at scale.

Each module holds one operator with its own general interface, and a thin job
``(spark, folder) -> DataFrame`` that applies it to a whole table.
"""
