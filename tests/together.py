"""Run a test's parametrized cases concurrently, since each is too small to use all cores."""

from concurrent.futures import ThreadPoolExecutor


def run_cases(request, test_func, check_func):
    """Call ``check_func`` with the parameters of each selected case of ``test_func``; return futures by case name."""
    cases = [item for item in request.session.items if item.function is test_func]
    with ThreadPoolExecutor(6) as pool:
        return {
            case.name: pool.submit(check_func, **case.callspec.params) for case in cases
        }
