"""DataFrame-to-DataFrame operators of the royalty and market workloads."""
