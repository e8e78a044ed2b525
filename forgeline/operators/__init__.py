"""DataFrame operators: joins, ordered walks, features, labels and models."""
