"""Patient-level and population-level clinical analyses."""
