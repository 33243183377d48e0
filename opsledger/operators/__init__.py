"""Generic table operators: versions and copies, keyed scans, ordered folds,
data-quality rules, key maintenance and graph cut vertices."""
