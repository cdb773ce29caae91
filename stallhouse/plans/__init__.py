"""Load plans: the batch jobs that populate and update a warehouse folder."""
