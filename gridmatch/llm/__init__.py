"""Operators that turn a text corpus into training data for language models.

Filtering     ``toxicity``, ``quality``, ``secret_scan``
Similarity    ``simhash``, ``imatch``, ``vector_search``
Data layout   ``mixing``, ``sharding``
Tokenization  ``bpe``, ``token_store``

``queries`` runs each operator on a data directory; the remaining modules are helpers. Documents
are DataFrames with ``doc_id`` and ``text`` columns. Nothing else in the library imports this
package.

Executor-side code is pickled by value and shipped with each task, so executors need the
third-party dependencies installed but not this library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
