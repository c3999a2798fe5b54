"""Rating models: ALS matrix factorization and factorization machines."""
