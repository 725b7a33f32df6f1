"""Tables and intermediate results on the cluster's shared storage."""
