"""Reports on film localization and its relationship with votes and ratings."""
