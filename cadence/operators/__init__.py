"""DataFrame operators: cleaning, sessions, features, summaries, tests, classifiers."""
