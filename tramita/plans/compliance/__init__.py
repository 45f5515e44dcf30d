"""Worker and site compliance with portal requirements."""
