"""tonefield: text analytics and sentiment classification on Spark.

The package is a set of DataFrame-to-DataFrame jobs:

* ``sources``   read text files, labelled corpora, fetched web pages and post logs;
* ``functions`` column expressions for tokenising, decoding bytes, HTML and JSON;
* ``operators`` word statistics, vocabularies, sampling, models and evaluation;
* ``plans``     end-to-end jobs that chain the operators (train, evaluate, score, scan);
* ``streaming`` Structured Streaming versions of the post jobs.
"""

__version__ = "0.1.0"
