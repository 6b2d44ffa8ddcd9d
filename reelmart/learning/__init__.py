"""Models trained on the catalogue: vote regressions, market prediction and language imputation."""
