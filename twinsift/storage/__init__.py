"""Storage for results across steps and runs: scratch tables, commits and updatable tables."""
