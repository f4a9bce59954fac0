"""The telecom preset and the batch jobs that run it end to end."""
