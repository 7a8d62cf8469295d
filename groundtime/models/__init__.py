"""Models of ground time: a feed-forward network trained data-parallel on Spark partitions,
a Spark ML regression forest, k-means subgroups and permutation feature importance."""
