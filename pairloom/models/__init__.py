"""Vocabularies and the models that answer translation prompts inside tasks."""
