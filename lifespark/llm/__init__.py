"""Preparing text for language-model training.

Chat formatting, near-duplicate search over embeddings and text, licence
scanning, toxicity and quality models, a byte-level language model, quality
rules, sequence packing and sampled tokenisation. Every operator takes and
returns DataFrames; :mod:`lifespark.llm.jobs` runs them over a folder of
tables.

Functions that run inside Python workers are sent with the tasks, so the
executors need numpy and pyarrow but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
