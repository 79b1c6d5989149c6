"""Jobs: operators composed over lake folders, landing areas and connections."""
