"""Text preprocessing for language model training: filtering, deduplication, tokenization and search.

Operators take a DataFrame of documents with an integer `doc_id` and a `text` column. Those named `with_...`
keep all input columns and add their own, replacing any of the same name. `jobs` applies each operator
to a directory of tables.
"""

from pyspark import cloudpickle

import tillworks

# Pickle the library by value so it ships with each task and executors need only its third-party dependencies.
cloudpickle.register_pickle_by_value(tillworks)
