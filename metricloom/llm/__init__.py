"""Text preprocessing for language-model training.

``language``         language identification by cross-parsing
``toxicity``         toxicity scoring with a weighted lexicon trained on labels
``repetition``       quality filters on repeated n-grams and lines
``simhash``          near-duplicate clustering
``jaccard``          exact similarity join on word shingles
``importance``       importance sampling of documents that resemble a target corpus
``collocations``     collocation extraction
``decontamination``  benchmark contamination detection
``bpe``              BPE encoding and decoding
``token_counts``     token counts updated incrementally as documents change
``chat``             training text from conversation event logs
``warc``             web archives and their metadata and plain-text derivatives
``sharding``         sharding stratified by source
``queries``          all of the above, ready to run on a directory of tables

Operators that add columns overwrite input columns with the same names and pass all others through.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
