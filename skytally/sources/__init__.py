"""Readers and writers for event files, photon CSV, wide CSV and the mission tables."""
