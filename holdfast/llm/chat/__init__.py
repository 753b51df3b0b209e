"""Reconstruct conversations from message threads with quoted replies, using only DataFrame functions."""
