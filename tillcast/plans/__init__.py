"""The three stages (prepare, train, predict) and the end-to-end run, each resumable."""
