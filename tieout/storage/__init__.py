"""Storage on the cluster's shared file system: scratch tables and atomic writes."""
