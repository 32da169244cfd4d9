"""Multi-step batch jobs that persist their state to directories and can be rerun or resumed."""
