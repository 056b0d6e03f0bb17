"""Multi-job pipelines that can be stopped and resumed."""
