"""Small general-purpose extracts, each based on a relational operation used in the report."""
