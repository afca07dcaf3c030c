"""End-to-end plans: the panel, the feature table, training, and the
incremental stores. Each job function takes a session and a dataset folder."""
