"""DataFrame-to-DataFrame operators of the incident workload."""
