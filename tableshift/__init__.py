"""tableshift: Spark-native migration of a legacy shop database to a new schema.

The package is organised the way a data team would run the job:

* ``sources``   -- declared legacy schemas, strict readers, key-range scans, sinks.
* ``functions`` -- column expressions (time shift, null recoding, collation keys).
* ``operators`` -- reusable DataFrame operators: skew-aware joins, interval
  (nested-set) joins, parent-pointer chains, dense numbering, rule checks, profiles.
* ``plans``     -- the shop migration itself: target schemas, the ten table
  mappings, the whole-database job, audits and change-log merges.
* ``streaming`` -- Structured Streaming versions of the incremental loads.

Every operator is a function from DataFrames to DataFrames; the jobs in
``plans`` and ``streaming`` also take the source folder and write their targets.
"""

__version__ = "0.1.0"
