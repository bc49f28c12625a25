"""marquee: a Spark-native pipeline for a catalogue of animated titles.

It takes raw title, genre, entity, company, character and voice-credit exports
(messy, repeated, partly orphaned) to keyed warehouse tables, per-title feature
rows, grouped reports, exploratory statistics and fitted regression models of
title popularity. Every step is a DataFrame transformation that Spark plans,
partitions and shuffles; only model-sized values (moments, coefficients, bucket
counts) ever reach the driver.

Layout:

- ``sources``: raw readers with declared schemas and a versioned Parquet table store.
- ``functions``: column expressions (cleaning, coercion) and scalar distribution maths.
- ``operators``: schema-generic building blocks (keyed dedupe and upsert, distinct
  counts, global ordering, statistics, least squares, graph components).
- ``plans``: the catalogue jobs built from those operators.
- ``streaming``: Structured Streaming versions of the incremental loads.
"""

__all__ = ["session"]
