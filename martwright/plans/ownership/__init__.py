"""Jobs for account ownership hierarchies and entity resolution."""
