"""Multi-stage batch jobs that read one stored layer and publish the next."""
