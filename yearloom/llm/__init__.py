"""Prepare text corpora for language-model training: filter, deduplicate, mix and tokenize.

Operators take a DataFrame with ``doc_id`` and ``text`` columns. Unless documented otherwise:

* null text is treated as an empty string, and text is never truncated;
* a *word* is a run of characters other than ASCII whitespace;
* ids may be null or duplicated, and every input row gets its own result;
* other columns pass through, unless overwritten by a result column of the same name;
* empty input produces an empty result with the usual schema.

Intermediate tables are written to the ``spark.checkpoint.dir`` directory, so losing an executor
only requires rerunning its active tasks.
"""

from yearloom.session import ship_module_to_executors

ship_module_to_executors(__name__)
