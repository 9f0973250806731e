"""Training-data preparation: filtering, de-duplicating, mixing and encoding text documents."""
