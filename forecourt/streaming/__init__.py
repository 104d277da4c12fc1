"""Streaming jobs that consume the ad topics. Each resumes from its checkpoint on restart."""
