"""Road network algorithms: connected components, distances, routes and derived analyses."""
