"""Readers for the raw inputs: census themes, the variable catalog, the mesh, archives, pages."""
