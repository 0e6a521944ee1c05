"""hiremart: recruiting reporting marts built as Spark jobs.

The package turns a tenant's applicant-tracking tables (requisitions,
positions, applications, step history, evaluations, exits, attributes and
code lists) into four keyed reporting tables and a set of funnel, quality
and sourcing reports.  Every job is a declarative DataFrame plan: Catalyst
prunes columns, pushes filters into the Parquet scans and picks join
strategies; nothing is collected to the driver.

Sub-packages:

* ``sources``   - declared source schemas, tenant folders, JDBC reads
* ``functions`` - column expressions (names, exact millisecond arithmetic,
  JSON metadata, text coercion)
* ``operators`` - reusable DataFrame operators (scopes, lookups,
  de-duplication, merges, history aggregates, durations, batches)
* ``plans``     - the marts and reports composed from operators
* ``sinks``     - versioned Parquet tables with keyed upsert, JDBC upsert
* ``jobs``      - refresh jobs, run audit and resumable batch loads
* ``streaming`` - Structured Streaming versions of incremental jobs
"""

__version__ = "0.1.0"
