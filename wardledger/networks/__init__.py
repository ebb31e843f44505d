"""Graph queries for record linkage, provider networks and procedure networks."""
