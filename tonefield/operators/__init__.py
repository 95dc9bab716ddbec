"""DataFrame operators: word statistics, vocabularies, sampling, models and evaluation."""
