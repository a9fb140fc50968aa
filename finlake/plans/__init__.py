"""Plans: named queries over source folders, and the layered jobs."""
