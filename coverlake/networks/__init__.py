"""Graph analyses of identity and employer networks."""
