"""Models trained on earlier days of the event history and evaluated on a holdout of the most recent days."""
