"""Templates for common public licenses and their standard notices, keyed by SPDX identifier.

Long licenses are represented by their title and recommended file header, provided the full text contains them. CC0
has no such header, so it is included in full. Callers can supply their own extended set of templates.
"""

from __future__ import annotations

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

MIT_TEXT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

ISC_TEXT = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""

BSD_CONDITIONS = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""

BSD_THIRD_CONDITION = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission.
"""

BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""

APACHE_GRANT = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with
the License. You may obtain a copy of the License at
"""

APACHE_DISCLAIMER = """
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License.
"""

MOZILLA_NOTICE = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at
"""

CC0_TEXT = """
Creative Commons Legal Code

CC0 1.0 Universal

CREATIVE COMMONS CORPORATION IS NOT A LAW FIRM AND DOES NOT PROVIDE LEGAL SERVICES. DISTRIBUTION OF THIS DOCUMENT DOES
NOT CREATE AN ATTORNEY-CLIENT RELATIONSHIP. CREATIVE COMMONS PROVIDES THIS INFORMATION ON AN "AS-IS" BASIS. CREATIVE
COMMONS MAKES NO WARRANTIES REGARDING THE USE OF THIS DOCUMENT OR THE INFORMATION OR WORKS PROVIDED HEREUNDER, AND
DISCLAIMS LIABILITY FOR DAMAGES RESULTING FROM THE USE OF THIS DOCUMENT OR THE INFORMATION OR WORKS PROVIDED HEREUNDER.

Statement of Purpose

The laws of most jurisdictions throughout the world automatically confer exclusive Copyright and Related Rights
(defined below) upon the creator and subsequent owner(s) (each and all, an "owner") of an original work of authorship
and/or a database (each, a "Work").

Certain owners wish to permanently relinquish those rights to a Work for the purpose of contributing to a commons of
creative, cultural and scientific works ("Commons") that the public can reliably and without fear of later claims of
infringement build upon, modify, incorporate in other works, reuse and redistribute as freely as possible in any form
whatsoever and for any purposes, including without limitation commercial purposes. These owners may contribute to the
Commons to promote the ideal of a free culture and the further production of creative, cultural and scientific works,
or to gain reputation or greater distribution for their Work in part through the use and efforts of others.

For these and/or other purposes and motivations, and without any expectation of additional consideration or
compensation, the person associating CC0 with a Work (the "Affirmer"), to the extent that he or she is an owner of
Copyright and Related Rights in the Work, voluntarily elects to apply CC0 to the Work and publicly distribute the Work
under its terms, with knowledge of his or her Copyright and Related Rights in the Work and the meaning and intended
legal effect of CC0 on those rights.

1. Copyright and Related Rights. A Work made available under CC0 may be protected by copyright and related or
neighboring rights ("Copyright and Related Rights"). Copyright and Related Rights include, but are not limited to, the
following:

i. the right to reproduce, adapt, distribute, perform, display, communicate, and translate a Work; ii. moral rights
retained by the original author(s) and/or performer(s); iii. publicity and privacy rights pertaining to a person's
image or likeness depicted in a Work; iv. rights protecting against unfair competition in regards to a Work, subject to
the limitations in paragraph 4(a), below; v. rights protecting the extraction, dissemination, use and reuse of data in
a Work; vi. database rights (such as those arising under Directive 96/9/EC of the European Parliament and of the
Council of 11 March 1996 on the legal protection of databases, and under any national implementation thereof, including
any amended or successor version of such directive); and vii. other similar, equivalent or corresponding rights
throughout the world based on applicable law or treaty, and any national implementations thereof.

2. Waiver. To the greatest extent permitted by, but not in contravention of, applicable law, Affirmer hereby overtly,
fully, permanently, irrevocably and unconditionally waives, abandons, and surrenders all of Affirmer's Copyright and
Related Rights and associated claims and causes of action, whether now known or unknown (including existing as well as
future claims and causes of action), in the Work (i) in all territories worldwide, (ii) for the maximum duration
provided by applicable law or treaty (including future time extensions), (iii) in any current or future medium and for
any number of copies, and (iv) for any purpose whatsoever, including without limitation commercial, advertising or
promotional purposes (the "Waiver"). Affirmer makes the Waiver for the benefit of each member of the public at large
and to the detriment of Affirmer's heirs and successors, fully intending that such Waiver shall not be subject to
revocation, rescission, cancellation, termination, or any other legal or equitable action to disrupt the quiet
enjoyment of the Work by the public as contemplated by Affirmer's express Statement of Purpose.

3. Public License Fallback. Should any part of the Waiver for any reason be judged legally invalid or ineffective under
applicable law, then the Waiver shall be preserved to the maximum extent permitted taking into account Affirmer's
express Statement of Purpose. In addition, to the extent the Waiver is so judged Affirmer hereby grants to each
affected person a royalty-free, non transferable, non sublicensable, non exclusive, irrevocable and unconditional
license to exercise Affirmer's Copyright and Related Rights in the Work (i) in all territories worldwide, (ii) for the
maximum duration provided by applicable law or treaty (including future time extensions), (iii) in any current or
future medium and for any number of copies, and (iv) for any purpose whatsoever, including without limitation
commercial, advertising or promotional purposes (the "License"). The License shall be deemed effective as of the date
CC0 was applied by Affirmer to the Work. Should any part of the License for any reason be judged legally invalid or
ineffective under applicable law, such partial invalidity or ineffectiveness shall not invalidate the remainder of the
License, and in such case Affirmer hereby affirms that he or she will not (i) exercise any of his or her remaining
Copyright and Related Rights in the Work or (ii) assert any associated claims and causes of action with respect to the
Work, in either case contrary to Affirmer's express Statement of Purpose.

4. Limitations and Disclaimers.

a. No trademark or patent rights held by Affirmer are waived, abandoned, surrendered, licensed or otherwise affected by
this document. b. Affirmer offers the Work as-is and makes no representations or warranties of any kind concerning the
Work, express, implied, statutory or otherwise, including without limitation warranties of title, merchantability,
fitness for a particular purpose, non infringement, or the absence of latent or other defects, accuracy, or the present
or absence of errors, whether or not discoverable, all to the greatest extent permissible under applicable law. c.
Affirmer disclaims responsibility for clearing rights of other persons that may apply to the Work or any use thereof,
including without limitation any person's Copyright and Related Rights in the Work. Further, Affirmer disclaims
responsibility for obtaining any necessary consents, permissions or other rights required for any use of the Work. d.
Affirmer understands and acknowledges that Creative Commons is not a party to this document and has no duty or
obligation with respect to this CC0 or use of the Work.
"""


def _gnu_notices(name: str, version: str, date: str) -> tuple[str, ...]:
    return (
        f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} "
        f"License as published by the Free Software Foundation, either version {version} of the License, or (at your "
        "option) any later version.",
        f"GNU {name} License, Version {version}, {date}",
        f"Licensed under the GNU {name} License, version {version}.",
    )


def _creative_commons_notices(code: str, name: str) -> tuple[str, ...]:
    return (
        f"This work is licensed under a Creative Commons {name} 4.0 International License.",
        f"Creative Commons {name} 4.0 International Public License",
        f"Licensed under CC {code} 4.0.",
    )


def _short_notices(name: str) -> tuple[str, ...]:
    return f"Licensed under the {name}.", f"Released under the {name}."


LICENSE_TEXTS = {
    "MIT": (MIT_TEXT, *_short_notices("MIT License")),
    "ISC": (ISC_TEXT, *_short_notices("ISC License")),
    "BSD-2-Clause": (
        BSD_CONDITIONS + BSD_DISCLAIMER,
        *_short_notices("BSD 2-Clause License"),
    ),
    "BSD-3-Clause": (
        BSD_CONDITIONS + BSD_THIRD_CONDITION + BSD_DISCLAIMER,
        *_short_notices("BSD 3-Clause License"),
    ),
    "Apache-2.0": (
        APACHE_GRANT + APACHE_DISCLAIMER,
        APACHE_GRANT,
        "Apache License, Version 2.0, January 2004",
        *_short_notices("Apache License, Version 2.0"),
    ),
    "MPL-2.0": (MOZILLA_NOTICE, "Mozilla Public License Version 2.0"),
    "GPL-2.0": _gnu_notices("General Public", "2", "June 1991"),
    "GPL-3.0": _gnu_notices("General Public", "3", "29 June 2007"),
    "LGPL-2.1": _gnu_notices("Lesser General Public", "2.1", "February 1999"),
    "LGPL-3.0": _gnu_notices("Lesser General Public", "3", "29 June 2007"),
    "AGPL-3.0": _gnu_notices("Affero General Public", "3", "19 November 2007"),
    "CC-BY-4.0": _creative_commons_notices("BY", "Attribution"),
    "CC-BY-SA-4.0": _creative_commons_notices("BY-SA", "Attribution-ShareAlike"),
    "CC-BY-ND-4.0": _creative_commons_notices("BY-ND", "Attribution-NoDerivatives"),
    "CC-BY-NC-4.0": _creative_commons_notices("BY-NC", "Attribution-NonCommercial"),
    "CC-BY-NC-SA-4.0": _creative_commons_notices(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike"
    ),
    "CC-BY-NC-ND-4.0": _creative_commons_notices(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"
    ),
    "CC0-1.0": (CC0_TEXT, "Dedicated to the public domain under CC0 1.0 Universal."),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain.",
    ),
    ALL_RIGHTS_RESERVED: ("All rights reserved.",),
}
TEMPLATES = {
    name: (*texts, f"SPDX-License-Identifier: {name}")
    for name, texts in LICENSE_TEXTS.items()
}
