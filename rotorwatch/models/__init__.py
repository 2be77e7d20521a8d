"""Two classifiers and two anomaly detectors. Each is trained on ``features`` vectors and adds a score column."""
