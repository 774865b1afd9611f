"""Training-data jobs over a corpus of text documents.

* ``quality_rules``    line-first cleaning and document rejection;
* ``simhash``          near-duplicate components of 64-bit fingerprints;
* ``decontamination``  positional index of the corpus, searched for benchmark text;
* ``mixing``           sources brought to target shares of the words;
* ``token_files``      token ids in patched frame-of-reference blocks;
* ``warc``             metadata and plain-text records derived from responses;
* ``quality_model``    two-view classifier trained on each other's labels;
* ``language_model``   bits per byte from mixed context predictors;
* ``substring_dedup``  long repeated substrings found by suffix sorting;
* ``personal_data``    personal data spans from voting labelers;
* ``collocations``     phrases that stand together more often than by chance;
* ``source_divergence`` how far sources differ, and in which terms;
* ``secrets``          credentials, told from copied examples by their spread.

Each job takes a DataFrame of documents (``doc_id``, ``text``, ``source``, ...)
and keeps to the columns it needs, so other columns may have any name.
"""

import sys

from pyspark import cloudpickle

# Functions that run in Python workers travel with the job, so that workers
# need numpy and pyarrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
