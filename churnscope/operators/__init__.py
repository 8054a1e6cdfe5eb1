"""Reusable DataFrame building blocks: cleaning, statistics and global ordering."""
