"""courtlens: a Spark engine for court-opinion analytics.

Raw inputs (a states sheet, scraped court listing pages and landed API pages
of case results) are loaded into three stored tables (states, courts, cases)
and answered with DataFrame jobs: case counts and shares per state, court,
circuit or census area, word and phrase containment rates, matching-case lists
and word-frequency trends over decision dates.

Modules:

* ``courtlens.functions``: column expressions (tokens, LIKE containment,
  court-name rules, Python-compatible rounding).
* ``courtlens.sources``: readers that turn raw inputs into typed DataFrames.
* ``courtlens.plans``: the stored-table model, numbering and size-checked joins,
  and one job per question taking ``(spark, data_dir)``.
* ``courtlens.operators``: the analytic questions as DataFrame-to-DataFrame
  functions.
* ``courtlens.streaming``: incremental versions of the ingestion and answers.
"""

__version__ = "0.1.0"
