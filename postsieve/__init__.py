"""Spark-native labelling of short posts: cleaning, sparse term features,
reproducible splits, classifiers, metrics and naive Bayes self-training."""
