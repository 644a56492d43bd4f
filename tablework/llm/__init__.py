"""Jobs that prepare text for training language models: filtering, de-duplication, privacy,
token budgets, mixing and formatting."""
