"""Preparing text corpora for language-model training: cleaning, near and exact duplicates,
scoring, mixing, sharding and packing, each as Spark jobs over whole tables."""
