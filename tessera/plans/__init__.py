"""Domain jobs: each module binds the operators to one family of tables."""
