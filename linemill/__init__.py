"""linemill: batch and streaming text analytics on Spark DataFrames.

The library counts words in line-oriented text, parses comma-separated
score records and picks the best record per group, looks up rows of a
versioned wide-column cell table, and lets users plug their own map and
reduce steps into a Spark plan.  Everything is expressed with the
DataFrame / SQL API so that Catalyst chooses the physical plan.

Subpackages:

* ``functions`` - Column -> Column building blocks (tokens, strict
  integers, age bands, report text, lower-casing, SQL registration).
* ``sources``   - readers for line files, score records and cell tables.
* ``operators`` - DataFrame -> DataFrame operators (word counts, arg-max,
  cell snapshots, skew-safe positions within groups, sketches,
  user map/reduce).
* ``sinks``     - key<TAB>value text output with an overlap guard and
  replace-after-complete semantics.
* ``plans``     - whole jobs and named queries over a folder of tables.
* ``streaming`` - Structured Streaming versions of the jobs.
"""

__version__ = "0.1.0"
