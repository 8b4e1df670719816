"""Package catalog (sidecar checks), package save/load/check, training jobs and rule models."""
